-- uses: users_per_installation
SELECT * FROM users_per_installation WHERE users > 1
