"""Content catalogue plans: genres, highlight shows and viewership reports."""
