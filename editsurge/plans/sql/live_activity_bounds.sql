{{feeds}}
SELECT grid_start, grid_end, n_hours FROM lbounds
