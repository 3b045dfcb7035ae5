"""Jobs that orchestrate the read, validation and write steps needed to update a table."""
