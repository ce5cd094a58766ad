-- Spells and seconds per issue and status.
-- uses: status_spells
SELECT issue_id AS id, status, count(*) AS n_spells, CAST(sum(seconds) AS BIGINT) AS total_seconds,
       max(seconds) AS longest_seconds
FROM status_spells
GROUP BY ALL
