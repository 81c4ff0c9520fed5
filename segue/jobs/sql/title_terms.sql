-- uses: tokens_by_reading, stems
SELECT role, pid, pos::INT AS pos, token, stem AS term
FROM tokens_by_reading JOIN stems USING (token)
WHERE reading = 'typed' AND length(stem) >= 3
