SELECT * FROM ended_versions WHERE ended_by = 'delete'
