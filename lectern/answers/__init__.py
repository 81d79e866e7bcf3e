"""Point-in-time answers to read commands, using the state as of each command's log position."""
