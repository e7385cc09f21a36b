SELECT *, ['bigint', 'double', 'double', 'text', 'bigint'] AS types FROM label_lines
