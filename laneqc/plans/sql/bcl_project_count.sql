with demux_c as (
  select run_folder, Lane, SampleID, coalesce(IndexSequence, '') as "Index",
    coalesce(sum(NumReads), 0)::bigint as Reads, coalesce(sum(NumPerfectIndexReads), 0)::bigint as Perfect_index_reads,
    coalesce(sum(NumOneMismatchIndexReads), 0)::bigint as One_mismatch_index_reads,
    coalesce(sum(NumTwoMismatchIndexReads), 0)::bigint as Two_mismatch_index_reads,
    avg(PctReads) as Pct_reads, avg(PctPerfectIndexReads) as Pct_perfect_index_reads,
    avg(PctOneMismatchIndexReads) as Pct_one_mismatch_index_reads, avg(PctTwoMismatchIndexReads) as Pct_two_mismatch_index_reads
  from (select distinct * from demux_stats) group by all
), qs as (
  select run_folder, Lane, SampleID, case when index2 is null or index2 = '' then "index" else "index" || '-' || index2 end as "Index",
    coalesce(sum(Yield), 0)::bigint as Yield, avg(MeanQualityScorePF) as Mean_quality_pf, avg(PctQ30) as Pct_q30
  from (select distinct * from quality_metrics) where not starts_with(ReadNumber, 'I') and "index" is not null group by all
), jq as (
  select d.run_folder, d.Lane, d.SampleID, d."Index", d.Reads, d.Pct_reads, d.Pct_perfect_index_reads, q.Yield, q.Pct_q30, q.Mean_quality_pf
  from demux_c d left join qs q on q.run_folder = d.run_folder and q.Lane = d.Lane and q.SampleID = d.SampleID and q."Index" = d."Index"
), sheet_lines as (
  select sheet_path, run_folder, i as pos, trim(l, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as line
  from (select sheet_path, run_folder, unnest(string_split(content, chr(10))) as l,
               generate_subscripts(string_split(content, chr(10)), 1) as i from sample_sheets)
), sheet_marked as (
  select *, max(case when starts_with(line, '[') then pos end) over (partition by sheet_path order by pos rows between unbounded preceding and current row) as sec
  from sheet_lines
), sheet_secs as (
  select m.*, s.line as sec_line from sheet_marked m left join sheet_marked s on s.sheet_path = m.sheet_path and s.pos = m.sec
), sheet_cand as (
  select *, row_number() over (partition by sheet_path, sec order by pos) as k_in_sec
  from sheet_secs
  where line <> '' and not starts_with(line, '[')
    and (starts_with(sec_line, '[Data]') or starts_with(sec_line, '[data]') or starts_with(sec_line, '[BCLConvert_Data]'))
), sheet_rows_raw as (
  select r.sheet_path, r.run_folder, row_number() over (partition by r.sheet_path order by r.pos)::int as row_no,
    string_split(h.line, ',') as h, string_split(r.line, ',') as f
  from sheet_cand r join sheet_cand h on h.sheet_path = r.sheet_path and h.sec = r.sec and h.k_in_sec = 1
  where r.k_in_sec > 1
), sheet_rows as (
  select sheet_path, run_folder, row_no,
  case when coalesce(list_position(h, 'Lane'), 0) > 0 then f[list_position(h, 'Lane')] end as "Lane",
  case when coalesce(list_position(h, 'Sample_ID'), 0) > 0 then f[list_position(h, 'Sample_ID')] end as "Sample_ID",
  case when coalesce(list_position(h, 'Sample_Name'), 0) > 0 then f[list_position(h, 'Sample_Name')] end as "Sample_Name",
  case when coalesce(list_position(h, 'Sample_Plate'), 0) > 0 then f[list_position(h, 'Sample_Plate')] end as "Sample_Plate",
  case when coalesce(list_position(h, 'Sample_Well'), 0) > 0 then f[list_position(h, 'Sample_Well')] end as "Sample_Well",
  case when coalesce(list_position(h, 'I7_Index_ID'), 0) > 0 then f[list_position(h, 'I7_Index_ID')] end as "I7_Index_ID",
  case when coalesce(list_position(h, 'index'), 0) > 0 then f[list_position(h, 'index')] end as "index",
  case when coalesce(list_position(h, 'I5_Index_ID'), 0) > 0 then f[list_position(h, 'I5_Index_ID')] end as "I5_Index_ID",
  case when coalesce(list_position(h, 'index2'), 0) > 0 then f[list_position(h, 'index2')] end as "index2",
  case when coalesce(list_position(h, 'Sample_Project'), 0) > 0 then f[list_position(h, 'Sample_Project')] end as "Sample_Project",
  case when coalesce(list_position(h, 'Description'), 0) > 0 then f[list_position(h, 'Description')] end as "Description",
  case when coalesce(list_position(h, 'Original_index'), 0) > 0 then f[list_position(h, 'Original_index')] end as "Original_index",
  case when coalesce(list_position(h, 'Original_Sample_ID'), 0) > 0 then f[list_position(h, 'Original_Sample_ID')] end as "Original_Sample_ID",
  case when coalesce(list_position(h, 'Original_Sample_Name'), 0) > 0 then f[list_position(h, 'Original_Sample_Name')] end as "Original_Sample_Name",
  list_contains(h, 'Lane') as has_lane, list_contains(h, 'index2') as has_index2
  from sheet_rows_raw
), names as (
  select distinct run_folder, Sample_ID, Sample_Name, Sample_Project from sheet_rows
), merged as (
  select j.run_folder, j.Lane, coalesce(n.Sample_Project, 'UNKNOWN') as Sample_Project, j.SampleID, coalesce(n.Sample_Name, 'UNKNOWN') as Sample_Name,
    j."Index", j.Reads, j.Pct_reads, j.Pct_perfect_index_reads, j.Yield, j.Pct_q30, j.Mean_quality_pf
  from jq j left join names n on n.run_folder = j.run_folder and n.Sample_ID = j.SampleID
), known as (select * from merged where SampleID <> 'Undetermined')
select run_folder, Lane, Sample_Project, count(distinct SampleID)::bigint as Sample_count from known group by all
