SELECT DISTINCT * REPLACE (trunc(in_alfabetizado)::BIGINT AS in_alfabetizado) FROM $tested_students
