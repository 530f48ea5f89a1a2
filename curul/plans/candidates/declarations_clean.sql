SELECT * FROM member_declarations
