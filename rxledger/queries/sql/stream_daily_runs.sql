-- uses: backfill_history
SELECT * FROM backfill_history
