"""Identity resolution across browsers and apps, and cross-device order attribution."""
