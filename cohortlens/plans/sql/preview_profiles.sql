-- The first five cleaned profiles.
-- uses: clean_profiles
SELECT row_number() OVER (ORDER BY employee_id)::INT AS place, *
FROM clean_profiles
QUALIFY place <= 5
