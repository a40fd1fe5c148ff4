-- uses: loaded_verdicts
SELECT * EXCLUDE (verdict) FROM loaded_verdicts WHERE verdict = 'ok'
