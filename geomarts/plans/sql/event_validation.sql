-- uses: event_verdicts
SELECT date, verdict, count(*) AS row_count FROM event_verdicts GROUP BY ALL
