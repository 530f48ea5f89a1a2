WITH old_marks AS (SELECT tipo, fecha, hora, person, grupo_parlamentario, resultado FROM marks_before_2025),
new_marks AS (SELECT tipo, fecha, hora, person, grupo_parlamentario, resultado FROM current_marks)
SELECT 'added' AS change, * FROM (FROM new_marks EXCEPT FROM old_marks)
UNION ALL SELECT 'removed', * FROM (FROM old_marks EXCEPT FROM new_marks)
