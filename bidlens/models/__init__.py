"""Models trained on the bid portfolio: win prediction, offer recommendation and bid similarity."""
