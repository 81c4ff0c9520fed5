-- uses: tokens_by_reading
SELECT role, pid, pos::INT AS pos, token FROM tokens_by_reading WHERE reading = 'typed'
