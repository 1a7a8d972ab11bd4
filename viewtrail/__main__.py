from viewtrail.cli import main

main()
