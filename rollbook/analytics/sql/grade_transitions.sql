WITH $returns
SELECT this.ay_start, this.grade_level, count(*) AS schools, sum(this.total_enrollment)::BIGINT AS learners,
       100 * sum(later.total_enrollment) / nullif(learners, 0) AS transition_pct,
       100 * sum(later.male_enrollment) / nullif(sum(this.male_enrollment), 0) AS male_transition_pct,
       100 * sum(later.female_enrollment) / nullif(sum(this.female_enrollment), 0) AS female_transition_pct
FROM returns AS this
JOIN returns AS later ON later.school_id = this.school_id
 AND later.ay_start = this.ay_start::BIGINT + 1 AND later.grade_order = this.grade_order + 1
GROUP BY this.ay_start, this.grade_level
