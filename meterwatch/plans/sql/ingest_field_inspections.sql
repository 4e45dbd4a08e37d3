SELECT * FROM inspections
