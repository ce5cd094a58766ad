-- The snapshot rows whose status is not a closed one.
-- uses: daily_snapshot, closed_names
SELECT * FROM daily_snapshot ANTI JOIN closed_names ON name = status
