-- The characters with the Unicode White_Space property.
SELECT string_agg(chr(code::INTEGER), '') AS white_space
FROM range(12289) AS codes (code)
WHERE code BETWEEN 9 AND 13 OR code BETWEEN 8192 AND 8202
   OR code IN (32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
