-- uses: tokens_by_reading, stems
SELECT token, stem, count(*) AS n FROM tokens_by_reading JOIN stems USING (token) WHERE reading = 'typed' GROUP BY ALL
