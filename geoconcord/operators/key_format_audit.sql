-- Rows per key source and key form; 'leading_zero' is counted on top of its form.
WITH ok AS (
  SELECT * FROM occ_features
  WHERE attributes IS NOT NULL
    AND county NOT IN (SELECT county FROM occ_features WHERE error IS NOT NULL)
), feats AS (
  SELECT TRY_CAST(json_extract_string(attributes, '$.objectid') AS BIGINT) AS oid, fetched_at, attributes FROM ok
), latest AS (
  SELECT oid, attributes FROM (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY fetched_at DESC, attributes DESC) AS rn FROM feats
  ) WHERE rn = 1
), keys AS (
  SELECT 'OCC' AS source, CAST(TRY_CAST(json_extract_string(attributes, '$.api') AS HUGEINT) AS VARCHAR) AS k FROM latest
  UNION ALL SELECT 'ENV', API_UWI_Unformatted FROM env_wells
  UNION ALL SELECT 'SP', Regulatory_API FROM sp_report
  UNION ALL SELECT 'REPO', uwi.uwi FROM well_records
), classed AS (
  SELECT source, k, CASE
      WHEN k IS NULL THEN 'null'
      WHEN regexp_full_match(k, '[0-9]{10}') THEN 'digits10'
      WHEN regexp_full_match(k, '[0-9]{14}') THEN 'digits14'
      WHEN regexp_full_match(k, '[0-9-]*-[0-9-]*')
           AND regexp_full_match(replace(k, '-', ''), '[0-9]{10}|[0-9]{14}') THEN 'dashed'
      ELSE 'other' END AS cls
  FROM keys
), sources(source) AS (VALUES ('OCC'), ('ENV'), ('SP'), ('REPO')),
classes(key_class) AS (VALUES ('null'), ('digits10'), ('digits14'), ('dashed'), ('other'), ('leading_zero'))
SELECT s.source, c.key_class,
       (SELECT count(*) FROM classed x WHERE x.source = s.source AND (
          (c.key_class <> 'leading_zero' AND x.cls = c.key_class) OR
          (c.key_class = 'leading_zero' AND x.cls IN ('digits10', 'digits14') AND starts_with(x.k, '0'))))::BIGINT AS rows
FROM sources s, classes c
