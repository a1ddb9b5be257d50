-- The profile tables that the named queries build, with the last day that each may see.
SELECT *
FROM (VALUES ('current', DATE '2024-10-31', DATE '9999-12-31'),
             ('last_week', DATE '2024-10-24', DATE '2024-10-24'),
             ('this_week', DATE '2024-10-31', DATE '2024-10-31')
     ) AS editions(edition, as_of, horizon)
