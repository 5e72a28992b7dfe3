-- uses: parsed_reports
SELECT DISTINCT * FROM parsed_reports
