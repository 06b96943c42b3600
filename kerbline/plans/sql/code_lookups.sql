SELECT lookup, code, description, descriptions FROM code_lookup
