"""Jobs: each reads its tables under a root folder and returns a DataFrame."""
