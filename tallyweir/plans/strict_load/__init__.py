"""All-or-nothing loading of comment and phone files."""
