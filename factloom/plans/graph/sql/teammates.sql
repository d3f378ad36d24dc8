SELECT unnest([subject_id, object_id]) AS player_id, unnest([object_id, subject_id]) AS teammate_id, num_games
FROM $pair_totals
WHERE edge_type = 'shares_team'
