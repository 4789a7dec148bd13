"""Jobs on an agent's experience log, game frames and training logs."""
