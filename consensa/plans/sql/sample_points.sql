SELECT participant_id, sample_id,
       [pred_african_ancestries, pred_south_asian_ancestries, pred_east_asian_ancestries,
        pred_european_ancestries, pred_american_ancestries] AS point
FROM sample_stats
