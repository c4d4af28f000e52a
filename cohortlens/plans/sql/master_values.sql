-- The members' cells of the master table, with their class and role.
-- uses: master_cells
SELECT employee_id, is_high_performer, position_name, feature, value
FROM master_cells JOIN population USING (employee_id)
