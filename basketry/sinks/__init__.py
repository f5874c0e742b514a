"""Writers for text files and tables. They create new files and fail rather than overwrite existing ones."""
