"""Generic DataFrame operators that are independent of attribution logic and robust to heavy key skew."""
