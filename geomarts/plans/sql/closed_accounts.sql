-- The accounts whose latest clear review found against them, as text.
SELECT user_id::VARCHAR AS name FROM account_reviews
WHERE user_id IS NOT NULL AND verdict IN ('genuine', 'bot', 'fake_position')
GROUP BY user_id
HAVING last(verdict ORDER BY reviewed_at, review_id) <> 'genuine'
