WITH slotted AS (SELECT id, observed_at, celsius, hour(observed_at) // 3 AS slot FROM temperatures),
usual AS (
    SELECT id, slot, median(celsius) AS usual_celsius FROM slotted GROUP BY ALL HAVING count(*) >= 8
),
spreads AS (
    SELECT id, slot, usual_celsius, median(abs(celsius - usual_celsius)) AS spread
    FROM slotted JOIN usual USING (id, slot)
    GROUP BY ALL
)
SELECT id, observed_at, celsius, usual_celsius, spread, (celsius - usual_celsius) / spread AS score
FROM slotted JOIN spreads USING (id, slot)
WHERE spread > 0 AND abs(score) > 5
