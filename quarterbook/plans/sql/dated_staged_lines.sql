-- Building block: the rows of the staged files proper, with their date read.
SELECT * EXCLUDE (trimestre), trimestre AS trimestre_text, {{date: staged_lines.trimestre}} AS trimestre
FROM staged_lines
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, 'consolidado')
