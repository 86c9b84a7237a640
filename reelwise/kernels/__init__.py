"""Small numpy helpers that operators call inside tasks, on one Arrow batch at a time."""
