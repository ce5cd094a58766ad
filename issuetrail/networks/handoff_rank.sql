-- Twenty iterations of weighted PageRank over reassignments.
-- uses: tracked_changes
WITH RECURSIVE handoffs AS (
  SELECT old_value AS giver, value AS taker FROM tracked_changes
  WHERE prop_key = 'assigned_to' AND old_value <> value
),
people AS (
  SELECT person, count(*) FILTER (gives) AS n_given, count(*) FILTER (NOT gives) AS n_taken,
         count(*) OVER () AS n_people
  FROM (SELECT unnest([giver, taker]) AS person, unnest([true, false]) AS gives FROM handoffs)
  GROUP BY person
),
scores(iteration, person, score) AS (
  SELECT 0, person, CAST(1 AS DOUBLE) / n_people FROM people
  UNION ALL
  SELECT iteration + 1, person,
         (0.15 + 0.85 * sum(if(n_given = 0, score, 0)) OVER ()) / n_people
           + 0.85 * coalesce(received, 0)
  FROM scores JOIN people USING (person)
  LEFT JOIN (
    SELECT taker, sum(score / n_given) AS received
    FROM scores JOIN people USING (person) JOIN handoffs ON giver = person GROUP BY taker
  ) ON taker = person
  WHERE iteration < 20
)
SELECT person, n_given, n_taken, score FROM scores JOIN people USING (person) WHERE iteration = 20
