-- uses: sessions
SELECT * EXCLUDE (left_seq), (epoch_us(left_at) - epoch_us(joined_at)) / 1e6 AS duration_sec FROM sessions
