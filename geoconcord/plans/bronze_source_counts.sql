-- Row count of each bronze source: agency features of counties without error replies
-- (one per feature), the second vendor's report rows, and the vendor's records.
WITH ok AS (
  SELECT * FROM occ_features
  WHERE attributes IS NOT NULL
    AND county NOT IN (SELECT county FROM occ_features WHERE error IS NOT NULL)
)
SELECT 'OCC' AS label,
       (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(json_extract_string(attributes, '$.objectid') AS BIGINT) FROM ok))::BIGINT AS row_count
UNION ALL SELECT 'S&P', count(*)::BIGINT FROM sp_report
UNION ALL SELECT 'Enverus', count(*)::BIGINT FROM env_wells
