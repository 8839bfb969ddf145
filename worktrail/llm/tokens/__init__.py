"""Count, encode, decode and store token ids."""
