"""Transform raw JSON command lines into validated tables and an outcome for every line."""
