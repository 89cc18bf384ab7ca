WITH chosen AS ${cleaned_trips} SELECT * FROM ${reducer_totals_of_chosen}
