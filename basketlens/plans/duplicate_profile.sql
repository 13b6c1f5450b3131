SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates,
       100.0::DOUBLE * sum(copies - 1) / NULLIF(sum(copies), 0) AS dup_pct FROM row_groups
