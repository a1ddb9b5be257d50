SELECT * FROM user_factsheet WHERE starts_with(user_id, 'JNDE')
