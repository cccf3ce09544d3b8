-- uses: named_shortages
SELECT shortage_key, initial_posting_date, age AS duration_days,
       format('{:,.1f} days ({:.1f} yrs)', age::DOUBLE, age / 365.25) AS duration_label
FROM named_shortages
WHERE age IS NOT NULL
