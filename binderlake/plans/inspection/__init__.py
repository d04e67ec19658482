"""Plans that run individual load and analysis steps and rules in isolation, to trace how a value was derived."""
