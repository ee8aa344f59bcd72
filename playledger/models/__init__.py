"""Models built on warehouse data: artist graphs, recommendations, predictions and estimates."""
