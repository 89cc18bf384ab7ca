WITH raw AS ${current_layout_trips}, lookup AS (SELECT * FROM zones)
SELECT * FROM ${output_of_raw}
