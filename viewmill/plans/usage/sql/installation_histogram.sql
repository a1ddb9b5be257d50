-- uses: users_per_installation
SELECT CASE users WHEN 0 THEN 'weird' WHEN 1 THEN 'equal to 1' ELSE 'greater than 1' END
           AS category,
       count(*) AS installations
FROM users_per_installation
GROUP BY ALL
