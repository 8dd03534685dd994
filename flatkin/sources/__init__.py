"""Read lines from files and tables and parse them into documents."""
