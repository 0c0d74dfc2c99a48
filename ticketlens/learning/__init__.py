"""Models trained on ticket text and history."""
