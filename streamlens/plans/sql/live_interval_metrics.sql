-- uses: interval_metrics
SELECT * FROM interval_metrics
