SELECT * FROM $pair_totals
