"""Reports, quality checks and models over readings and archives. None of them modifies an archive."""
