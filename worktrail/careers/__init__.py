"""Job transitions and the networks derived from them."""
