SELECT participant_id, unnest(['african', 'south_asian', 'east_asian', 'european', 'american']) AS ancestry,
       unnest([pred_african_ancestries, pred_south_asian_ancestries, pred_east_asian_ancestries,
               pred_european_ancestries, pred_american_ancestries]) AS prop
FROM sample_stats
