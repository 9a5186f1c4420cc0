"""Result tables and previews."""
