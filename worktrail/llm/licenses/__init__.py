"""Licence notice detection: signature rules and the scanner that applies them."""
