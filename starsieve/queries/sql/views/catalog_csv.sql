SELECT *, ['bigint', 'double', 'double', 'double', 'double', 'double', 'double', 'double', 'bigint',
           'bigint', 'bigint', 'bigint', 'decimal', 'text', 'double', 'bigint', 'bigint', 'bigint']
          AS types
FROM catalog_lines
