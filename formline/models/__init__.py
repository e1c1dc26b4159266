"""Winner prediction models. Each model outputs a score, where lower means more likely to win."""
