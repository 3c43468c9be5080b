"""Models and statistics learned from touches, sessions and credits."""
