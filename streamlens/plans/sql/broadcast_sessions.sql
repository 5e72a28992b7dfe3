-- uses: broadcasts
SELECT * EXCLUDE (end_seq) FROM broadcasts
