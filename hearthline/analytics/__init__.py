"""Climate analytics and reporting on the warehouse table."""
