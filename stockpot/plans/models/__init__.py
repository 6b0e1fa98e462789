"""Train and extend token models, and validate candidate replacements."""
