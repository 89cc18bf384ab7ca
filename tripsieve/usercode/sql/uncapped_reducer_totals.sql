WITH chosen AS ${trips_in_range} SELECT * FROM ${reducer_totals_of_chosen}
