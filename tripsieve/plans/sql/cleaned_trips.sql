WITH raw AS ${raw_trips}, lookup AS (SELECT * FROM zones)
SELECT * FROM ${output_of_raw}
